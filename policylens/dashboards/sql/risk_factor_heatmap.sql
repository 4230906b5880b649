-- uses: risk_factor_stats
select
    product_type, factor_type,
    sum(factor_count)::bigint as factor_count, mean(avg_impact) as avg_impact
from risk_factor_stats
where product_type is not null and factor_type is not null
group by all
