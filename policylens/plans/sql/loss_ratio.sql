-- uses: live_claims, live_policies
select
    date_trunc('month', reported_date)::date as month, product_type,
    count(*) as total_claims,
    sum(approved_amount) as incurred_losses,
    sum(premium_amount) as earned_premium,
    if(earned_premium > 0, round((100 * incurred_losses / earned_premium)::decimal(38, 9), 2), 0)
        as loss_ratio_pct,
    mean(approved_amount) as avg_claim_amount,
    if(
        sum(estimated_amount) > 0,
        round((100 * incurred_losses / sum(estimated_amount))::decimal(38, 9), 2),
        0
    ) as estimated_vs_approved
from live_claims join live_policies using (policy_id)
group by month, product_type
