-- uses: live_claims, live_payments
select claim_id, coalesce(sum(amount), 0) as total_paid, count(payment_id) as payment_count
from live_claims left join live_payments using (claim_id)
group by claim_id
