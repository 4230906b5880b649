-- uses: customer_risk
select
    age_band,
    count(*) as customer_count,
    mean(avg_risk_score) as avg_risk,
    sum(total_claims)::bigint as claim_count,
    mean(total_premium) as avg_premium,
    round_even(mean(total_claims)::decimal(28, 9), 2)::decimal(38, 2) as claim_rate
from customer_risk
join (
    values ('18-25', 18, 25), ('26-35', 26, 35), ('36-45', 36, 45),
        ('46-55', 46, 55), ('56-65', 56, 65), ('65+', 66, 100)
) as bands(age_band, lowest, highest) on customer_age between lowest and highest
group by all
