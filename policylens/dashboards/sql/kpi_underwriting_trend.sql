-- uses: kpi_underwriting
select * exclude (avg_coverage) from kpi_underwriting
