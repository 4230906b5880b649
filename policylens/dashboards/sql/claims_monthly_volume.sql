-- uses: selectable_claims
select date_trunc('month', reported_date)::date as month, count(*) as claim_count
from selectable_claims
where reported_date is not null
group by all
