-- uses: kpi_claims
select * from kpi_claims
