-- uses: live_decisions
select
    case
        when risk_score >= 75 then 'VERY_HIGH'
        when risk_score >= 50 then 'HIGH'
        when risk_score >= 25 then 'MEDIUM'
        when risk_score is not null then 'LOW'
    end as score_band,
    risk_category,
    count(*) as decision_count,
    score_band = risk_category as agrees
from live_decisions
group by score_band, risk_category
