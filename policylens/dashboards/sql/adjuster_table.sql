-- uses: adjuster_leaderboard
select *
from (select * exclude (position) from adjuster_leaderboard) as shown(
    "Adjuster", "Region", "Claims", "Open", "Settled", "Denied", "Settlement %",
    "Approved $", "Paid $", "Avg Claim", "Avg Days", "Fraud", "High Priority"
)
