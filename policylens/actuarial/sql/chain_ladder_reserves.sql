-- uses: live_payments, live_claims, live_policies
with incurred as (
    select
        claim_id, product_type, estimated_amount,
        date_trunc('quarter', incident_date)::date as incident_quarter,
        date_diff('month', incident_quarter, date '2026-01-01') // 3 - 1 as age
    from live_claims join live_policies using (policy_id)
    where incident_date <= date '2026-03-27'
),
paid as (
    select *, greatest(date_diff('month', incident_quarter, payment_date) // 3, 0) as paid_at_age
    from live_payments join incurred using (claim_id)
    where payment_date <= date '2026-03-27'
),
growth as (
    select
        product_type, step,
        sum(amount) filter (paid_at_age <= step) as paid_before,
        sum(amount) filter (paid_at_age <= step + 1) as paid_after
    from (select *, unnest(range(age)) as step from paid)
    group by all
),
cohorts as (
    select
        product_type, incident_quarter, age, count(*) as claim_count,
        coalesce(sum(estimated_amount), 0) as estimated,
        coalesce(sum(in_all), 0) as paid_to_date, coalesce(sum(when_closed), 0) as paid_at_close
    from incurred left join (
        select claim_id, sum(amount) as in_all,
            sum(amount) filter (paid_at_age <= age) as when_closed
        from paid group by all
    ) using (claim_id)
    group by all
),
projected as (
    select *, if(paid_at_close > 0, factor, null) as development_factor
    from cohorts, lateral (
        select coalesce(product(paid_after / paid_before), 1) as factor
        from growth
        where growth.product_type is not distinct from cohorts.product_type
            and step >= age and paid_before > 0 and paid_after > 0
    )
)
select
    product_type, incident_quarter, date '2026-03-27' as valuation_date, claim_count,
    estimated as estimated_amount, paid_to_date,
    if(paid_at_close > 0, 'chain_ladder', 'expected_losses') as method, development_factor,
    greatest(paid_to_date::double, coalesce(
        paid_at_close * development_factor,
        estimated * sum(paid_at_close * development_factor) over same_product
            / nullif(greatest(sum(estimated) filter (paid_at_close > 0) over same_product, 0), 0),
        estimated
    )) as ultimate,
    ultimate - paid_to_date as reserve
from projected
window same_product as (partition by product_type)
