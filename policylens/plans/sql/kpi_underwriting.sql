-- uses: dated_decisions
select
    month, product_type,
    count(*) as total_decisions,
    count(*) filter (decision = 'APPROVED') as approved,
    count(*) filter (decision = 'DECLINED') as declined,
    count(*) filter (decision = 'REFERRED') as referred,
    count(*) filter (decision = 'COUNTER_OFFER') as counter_offers,
    round((100 * approved / total_decisions)::decimal(38, 9), 2) as approval_rate,
    mean(decision_risk_score) as avg_risk_score,
    mean(coverage_amount) as avg_coverage,
    mean(premium_amount) as avg_premium,
    sum(premium_amount) as total_premium,
    sum(coverage_amount) as total_coverage,
    mean(credit_score) as avg_credit_score,
    count(*) filter (review_flag = 1) as review_flag_count
from dated_decisions
group by month, product_type
