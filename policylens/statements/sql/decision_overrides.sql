-- uses: live_decisions
with versions as (
    select decision_id, null as stmt_no, decision, premium_adjustment_pct, notes
    from live_decisions
    union all
    select decision_id, stmt_no, decision, premium_adjustment_pct, notes
    from batch_statements
    where kind = 'override'
)
select
    decision_id, policy_id, decision_date, live_decisions.decision as old_decision,
    versions.* exclude (decision_id, stmt_no),
    count(stmt_no) over (partition by decision_id) as override_count
from versions join live_decisions using (decision_id)
qualify row_number() over (partition by decision_id order by stmt_no desc nulls last) = 1
