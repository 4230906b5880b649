-- uses: kpi_underwriting
select
    selection,
    coalesce(sum(total_decisions), 0)::bigint as total_decisions,
    coalesce(100 * sum(approved) / sum(total_decisions), 0) as approval_rate,
    mean(avg_risk_score) as avg_risk_score,
    coalesce(sum(review_flag_count), 0)::bigint as reviews_flagged
from (values ('all'), ('chosen')) as selections(selection)
left join kpi_underwriting on if(
    selection = 'all',
    product_type is not null,
    product_type in ('AUTO', 'HOME') and month between date '2024-01-01' and date '2025-06-01'
)
group by selection
