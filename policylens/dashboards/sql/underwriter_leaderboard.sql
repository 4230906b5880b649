-- uses: underwriter_performance
select
    row_number() over (
        order by total_decisions desc, underwriter_name, uw_specialization, uw_experience
    )::int as position,
    * exclude (avg_coverage_amount, total_coverage_written, avg_premium_adjustment) replace (
        round(avg_risk_score::decimal(38, 9), 1) as avg_risk_score,
        round(total_premium_written) as total_premium_written,
        round(review_flag_rate, 1) as review_flag_rate
    )
from underwriter_performance
