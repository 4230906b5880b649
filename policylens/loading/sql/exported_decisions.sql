-- query: csv_export_roundtrip
-- uses: live_decisions
select * exclude (_cdc_inserted_at, _cdc_updated_at, _cdc_deleted) replace (
    nullif(decision, '\N') as decision,
    nullif(risk_category, '\N') as risk_category,
    nullif(conditions, '\N') as conditions,
    nullif(notes, '\N') as notes,
    date_trunc('second', decision_date) as decision_date,
    date_trunc('second', created_at) as created_at
)
from live_decisions
