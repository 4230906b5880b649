select * from customers where _cdc_deleted is not true
