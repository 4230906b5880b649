select
    factor_type, factor_value, product_type,
    count(*) as factor_count,
    round(mean(impact_score)::decimal(38, 9), 2)::decimal(5, 2) as avg_impact,
    max(impact_score) as max_impact
from risk_factors join policies using (policy_id, _cdc_deleted)
where not _cdc_deleted
group by all
