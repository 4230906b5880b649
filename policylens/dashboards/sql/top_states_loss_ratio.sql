-- uses: geographic_loss_ratio
select
    row_number() over (order by loss_ratio_pct desc, state nulls last, total_policies desc)::int
        as position,
    *,
    loss_ratio_pct > 40 as above_limit
from geographic_loss_ratio
qualify position <= 15
