select * from claims where _cdc_deleted is not true
