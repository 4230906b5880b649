-- uses: live_payments, live_claims
select payment_id, 'claim_not_approved' as rule, claim_id, amount
from live_payments join live_claims using (claim_id)
where amount > 0 and status not in ('APPROVED', 'SETTLED', 'CLOSED')
union all
select payment_id, 'paid_before_report', claim_id, amount
from live_payments join live_claims using (claim_id)
where payment_date < reported_date
