-- uses: live_claims, live_payments
select
    claim_id, claim_number, status as claim_status,
    sum(amount) as total_paid,
    count(*) as payment_count,
    min(payment_date) as first_payment_date,
    max(payment_date) as last_payment_date,
    (last_payment_date - first_payment_date)::int as days_between_first_last,
    count(*) filter (payment_type = 'PARTIAL') as partial_payments,
    count(*) filter (payment_type = 'FINAL') as final_payments,
    count(*) filter (payment_type = 'SUPPLEMENT') as supplement_payments,
    sum(if(payment_method = 'CHECK', amount, 0)) as check_amount,
    sum(if(payment_method = 'ACH', amount, 0)) as ach_amount,
    sum(if(payment_method = 'WIRE', amount, 0)) as wire_amount
from live_claims join live_payments using (claim_id)
group by claim_id, claim_number, status
