-- uses: live_policies
select
    policy_id,
    row_number() over (order by sha256('42:' || policy_id), policy_id)::int as position,
    policy_number, customer_id, product_type, status
from live_policies
where status in ('ACTIVE', 'EXPIRED')
qualify position <= 2000
