-- uses: live_factors
select
    policy_id, (place - 1) // 100 + 1 as part_no,
    count(*) as factor_count, string_agg(item, '; ' order by place) as factor_details
from (
    select
        policy_id, factor_type || ': ' || factor_value as item,
        row_number() over (
            partition by policy_id order by abs(impact_score) desc nulls first, factor_id
        ) as place
    from live_factors
    where item is not null
)
group by all
