-- uses: selectable_claims
select status_label, position, count(claim_id) as claim_count
from (
    values ('Open', 1), ('Under Review', 2), ('Approved', 3),
        ('Settled', 4), ('Denied', 5), ('Closed', 6)
) as statuses(status_label, position)
left join selectable_claims on claim_status = upper(replace(status_label, ' ', '_'))
group by all
