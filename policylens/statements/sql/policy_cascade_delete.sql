-- uses: live_factors, live_decisions, deletable_policies
with purges as (select policy_id, stmt_no, kind from batch_statements where kind = 'purge_policy')
select table_name, row_key, policy_id, min(stmt_no) as stmt_no, arg_min(kind, stmt_no) as kind
from (
    select 'risk_factors', factor_id, live_factors.policy_id, stmt_no, kind
    from live_factors join batch_statements using (factor_id)
    where kind = 'delete_factor'
    union all
    select 'risk_factors', factor_id, policy_id, stmt_no, kind
    from live_factors join purges using (policy_id)
    union all
    select 'underwriting_decisions', decision_id, policy_id, stmt_no, kind
    from live_decisions join purges using (policy_id)
    union all
    select 'policies', policy_id, policy_id, stmt_no, kind
    from deletable_policies join purges using (policy_id)
) as hits(table_name, row_key, policy_id, stmt_no, kind)
group by all
