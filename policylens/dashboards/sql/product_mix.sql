select
    product_type, count(*) as policy_count,
    round(sum(premium_amount)) as total_premium, round(sum(coverage_amount)) as total_coverage,
    row_number() over (order by total_premium desc nulls first, product_type nulls last)::int
        as position
from policies
where not _cdc_deleted
group by product_type
