-- uses: loss_ratio
select * exclude (avg_claim_amount, estimated_vs_approved) from loss_ratio
