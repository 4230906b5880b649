-- uses: selectable_claims
select claim_type, product_type, count(*) as claim_count from selectable_claims group by all
