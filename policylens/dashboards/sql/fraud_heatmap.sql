-- uses: selectable_claims
select product_type, claim_type, count(*) as fraud_count
from selectable_claims
where fraud_flag = 1
group by all
