select line_id, table_name, regexp_replace(line, '\r\z', '') as record
from load_lines
where line_no <> 1
