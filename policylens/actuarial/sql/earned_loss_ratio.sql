-- uses: live_policies, live_claims
with earning as (
    select * from live_policies
    where product_type is not null and premium_amount is not null
        and expiration_date > effective_date
),
days as (
    select
        product_type,
        premium_amount / (expiration_date - effective_date) as share,
        unnest(range(effective_date, least(expiration_date, date '2026-03-27'), interval 1 day))
            as day
    from earning
    union all by name
    select product_type, incident_date as day, claim_id, approved_amount
    from live_claims join earning using (policy_id)
    where incident_date < date '2026-03-27'
)
select
    date_trunc('month', day)::date as month, product_type,
    count(share) as policy_days,
    round(coalesce(fsum(share), 0), 10) as earned_premium,
    count(claim_id) as claim_count,
    coalesce(sum(approved_amount), 0) as incurred_losses,
    case when earned_premium > 0 then 100 * incurred_losses / fsum(share) end as loss_ratio_pct
from days
group by month, product_type
