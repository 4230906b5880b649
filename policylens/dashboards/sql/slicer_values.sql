-- uses: dated_decisions, claims_detail, risk_factor_stats
select *, row_number() over (partition by page, slicer order by value)::int as position
from (
    select 'underwriting', 'product_type', product_type from dated_decisions
    union select 'underwriting', 'first_month', min(month)::varchar from dated_decisions
    union select 'underwriting', 'last_month', max(month)::varchar from dated_decisions
    union select 'claims', 'claim_type', claim_type from claims_detail
    union select 'claims', 'product_type', product_type from claims_detail
    union select 'risk', 'product_type', product_type from risk_factor_stats
) as options(page, slicer, value)
where value is not null
