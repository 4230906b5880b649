select * from policies where _cdc_deleted is not true
