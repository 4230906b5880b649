-- uses: fraud_summary
select * exclude (fraud_paid_amount) from fraud_summary
