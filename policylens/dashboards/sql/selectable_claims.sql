-- uses: claims_detail
select * from claims_detail where claim_type is not null and product_type is not null
