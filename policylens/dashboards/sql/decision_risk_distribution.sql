-- uses: underwriting_detail
select
    decision, risk_category,
    case risk_category
        when 'LOW' then 1 when 'MEDIUM' then 2 when 'HIGH' then 3 when 'VERY_HIGH' then 4
    end as category_order,
    count(*) as decision_count
from underwriting_detail
where decision is not null
group by all
