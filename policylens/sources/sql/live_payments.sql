select * from claim_payments where _cdc_deleted is not true
