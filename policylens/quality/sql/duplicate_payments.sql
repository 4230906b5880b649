-- uses: live_payments
select
    claim_id, payment_date, amount, payee_name,
    count(*) as bookings, min(payment_id) as first_payment_id, max(payment_id) as last_payment_id,
    (amount * (bookings - 1))::decimal(38, 2) as overpaid_amount
from live_payments
where claim_id is not null and payment_date is not null and amount > 0
group by claim_id, payment_date, amount, payee_name
having bookings > 1
