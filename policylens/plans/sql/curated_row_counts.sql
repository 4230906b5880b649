-- query: build_curated_layer
-- uses: underwriting_detail, risk_factor_summary, claims_detail, claim_payments_summary
-- uses: customer_360
select 'underwriting_detail' as view_name, 'underwriting' as schema_name, count(*) as row_count
from underwriting_detail
union all select 'risk_factor_summary', 'underwriting', count(*) from risk_factor_summary
union all select 'claims_detail', 'claims', count(*) from claims_detail
union all select 'claim_payments_summary', 'claims', count(*) from claim_payments_summary
union all select 'customer_360', 'common', count(*) from customer_360
