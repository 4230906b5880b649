-- uses: underwriting_detail
select
    underwriter_name, uw_specialization, uw_experience,
    count(*) as total_decisions,
    count(*) filter (decision = 'APPROVED') as approved_count,
    count(*) filter (decision = 'DECLINED') as declined_count,
    count(*) filter (decision = 'REFERRED') as referred_count,
    round((100 * approved_count / total_decisions)::decimal(38, 9), 2) as approval_rate,
    mean(decision_risk_score) as avg_risk_score,
    mean(coverage_amount) as avg_coverage_amount,
    sum(if(decision = 'APPROVED', premium_amount, 0)) as total_premium_written,
    sum(if(decision = 'APPROVED', coverage_amount, 0)) as total_coverage_written,
    mean(premium_adjustment_pct) as avg_premium_adjustment,
    round((100 * count(*) filter (review_flag = 1) / total_decisions)::decimal(38, 9), 2)
        as review_flag_rate,
    count(*) filter (risk_category in ('HIGH', 'VERY_HIGH')) as high_risk_decisions
from underwriting_detail
group by 1, 2, 3
having underwriter_name is not null
