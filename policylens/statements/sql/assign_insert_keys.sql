-- uses: table_names, landed_rows
with inserts as (
    select
        stmt_no, table_name,
        case table_name
            when 'customers' then customer_id
            when 'policies' then policy_id
            when 'underwriting_decisions' then decision_id
            when 'claims' then claim_id
            when 'claim_payments' then payment_id
            when 'risk_factors' then factor_id
        end as id
    from batch_statements join table_names using (table_name)
    where kind = 'insert' and is_changing
),
known as (
    select table_name, row_key as id, null as stmt_no from landed_rows
    union all select table_name, id, stmt_no from inserts
)
select
    stmt_no, table_name,
    coalesce(
        id,
        (select coalesce(max(id), 0) from known where table_name = this.table_name)
            + row_number() over (partition by table_name, id order by stmt_no)
    ) as row_key,
    case
        when id is null then 'assigned'
        when exists (
            from known
            where table_name = this.table_name and id = this.id
                and (stmt_no is null or stmt_no < this.stmt_no)
        ) then 'refused'
        else 'given'
    end as outcome
from inserts as this
