-- uses: risk_factor_stats
select
    focus,
    row_number() over (partition by focus order by sum(factor_count) desc, factor_type)::int
        as position,
    factor_type, sum(factor_count)::bigint as factor_count, mean(avg_impact) as avg_impact
from (values ('All'), ('HOME')) as focuses(focus)
join risk_factor_stats on focus = 'All' or focus = product_type
where factor_type is not null
group by focus, factor_type
qualify position <= 10
