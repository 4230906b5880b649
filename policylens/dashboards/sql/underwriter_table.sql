-- uses: underwriter_leaderboard
select *
from (select * exclude (position, referred_count) from underwriter_leaderboard) as shown(
    "Name", "Specialty", "Exp (yrs)", "Decisions", "Approved", "Declined", "Approval %",
    "Avg Risk", "Premium Written", "Review %", "High Risk"
)
