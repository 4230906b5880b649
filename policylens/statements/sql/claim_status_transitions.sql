-- uses: live_claims
with recursive numbered as (
    select *, row_number() over (partition by claim_id order by stmt_no) as turn
    from batch_statements
    where kind = 'claim_status'
),
walk as (
    select
        claim_id, estimated_amount, status as old_status, false as fits, status,
        approved_amount::decimal(14, 2) as approved_amount, updated_at,
        0::bigint as applied, 0::bigint as skipped
    from live_claims
    union all
    select
        walk.claim_id, walk.estimated_amount, old_status,
        coalesce(walk.status = guard_status and step.status is not null, false) as applies,
        if(applies, step.status, walk.status),
        case
            when applies and step.status = 'APPROVED'
                then round(walk.estimated_amount * approval_factor, 2)
            when applies and step.status = 'DENIED' then 0
            else walk.approved_amount
        end,
        if(applies, issued_at, updated_at),
        applied + applies::int,
        skipped + 1 - applies::int
    from walk join numbered as step
        on step.claim_id = walk.claim_id and turn = applied + skipped + 1
)
select distinct on (claim_id) * exclude (estimated_amount, fits)
from walk
order by applied + skipped desc
