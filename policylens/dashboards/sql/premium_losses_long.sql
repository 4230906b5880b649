-- uses: monthly_premium_vs_losses
select month, 'WRITTEN_PREMIUM' as metric, written_premium as amount from monthly_premium_vs_losses
union all
select month, 'INCURRED_LOSSES', incurred_losses from monthly_premium_vs_losses
