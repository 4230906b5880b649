-- uses: live_factors
select
    policy_id,
    count(*) as total_factors,
    count(*) filter (impact_score > 0) as negative_factors,
    count(*) filter (impact_score <= 0) as positive_factors,
    avg(impact_score) as avg_impact,
    max(impact_score) as max_impact,
    coalesce(
        string_agg(
            factor_type || ': ' || factor_value, '; '
            order by abs(impact_score) desc nulls first, factor_id
        ),
        ''
    ) as factor_details
from live_factors
group by all
