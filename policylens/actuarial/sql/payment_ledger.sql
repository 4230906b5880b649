-- uses: live_payments, live_claims
select
    payment_id, claim_id,
    row_number() over so_far::int as payment_no,
    payment_date, payment_type, amount,
    sum(coalesce(amount, 0)) over so_far as paid_so_far,
    approved_amount - paid_so_far as remaining
from live_payments join live_claims using (claim_id)
window so_far as (partition by claim_id order by payment_date nulls last, payment_id)
