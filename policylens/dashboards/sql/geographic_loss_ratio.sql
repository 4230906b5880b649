-- uses: geographic_summary
select state, total_policies, total_premium, total_claims, total_approved, loss_ratio_pct
from geographic_summary
