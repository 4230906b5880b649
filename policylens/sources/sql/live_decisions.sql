select * from underwriting_decisions where _cdc_deleted is not true
