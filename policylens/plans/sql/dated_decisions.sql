-- uses: underwriting_detail
select date_trunc('month', decision_date at time zone 'UTC')::date as month, *
from underwriting_detail
where decision_date is not null
