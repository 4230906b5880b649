-- uses: dated_decisions
select decision_label, position, count(product_type) as decision_count
from (
    values ('Approved', 1, 'APPROVED'), ('Declined', 2, 'DECLINED'),
        ('Referred', 3, 'REFERRED'), ('Counter-Offer', 4, 'COUNTER_OFFER')
) as outcomes(decision_label, position, decision)
left join dated_decisions using (decision)
group by all
