-- uses: dated_decisions
select
    month, product_type,
    count(*) filter (decision = 'APPROVED') as approved,
    count(*) as total_decisions,
    round_even((100 * approved / total_decisions)::decimal(28, 9), 1)::decimal(38, 1)
        as approval_rate
from dated_decisions
where product_type is not null
group by month, product_type
