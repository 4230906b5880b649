select * from risk_factors where _cdc_deleted is not true
