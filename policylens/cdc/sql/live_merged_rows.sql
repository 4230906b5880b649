-- uses: merged_rows
select * from merged_rows where _cdc_deleted is not true
