-- uses: row_changes
with changes as (
    select distinct claim_id, seq, op, status, committed_at
    from row_changes
    where table_name = 'claims'
),
ended as (
    select *, (
        select min(seq)
        from changes as later
        where later.claim_id = this.claim_id and later.seq > this.seq
            and (later.op = 'D' or later.status is distinct from this.status)
    ) as end_seq
    from changes as this
    where op <> 'D'
)
select
    ended.claim_id, min(ended.seq) as from_seq, ended.status,
    arg_min(ended.committed_at, ended.seq) as valid_from, ending.committed_at as valid_to,
    count(*) as change_count,
    case when ending.op = 'D' then 'delete' when ending.op <> 'D' then 'status' end as ended_by
from ended left join changes as ending on ending.seq = end_seq
group by ended.claim_id, ended.status, end_seq, ending.committed_at, ending.op
