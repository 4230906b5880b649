-- uses: live_policies
with judged as (
    select
        policy_id, stmt_no, issued_at, step.status as new_status,
        live_policies.status = 'ACTIVE' and step.status is not null and stmt_no <= coalesce(
            min(stmt_no) filter (step.status <> 'ACTIVE') over (partition by policy_id), stmt_no
        ) as applies
    from batch_statements as step join live_policies using (policy_id)
    where kind = 'policy_status'
)
select
    policy_id, live_policies.status as old_status,
    coalesce(arg_max(new_status, stmt_no) filter (applies), live_policies.status) as status,
    coalesce(arg_max(issued_at, stmt_no) filter (applies), live_policies.updated_at) as updated_at,
    count(stmt_no) filter (applies) as applied,
    count(stmt_no) filter (applies is not true) as skipped
from live_policies left join judged using (policy_id)
group by policy_id, live_policies.status, live_policies.updated_at
