-- uses: customer_risk
select
    credit_band,
    count(*) as customer_count,
    mean(loss_ratio) as avg_loss_ratio,
    mean(total_premium) as avg_premium,
    sum(loss_ratio) > 50 * count(*) as above_limit
from customer_risk
join (
    values ('300-500', 300, 500), ('501-600', 501, 600), ('601-700', 601, 700),
        ('701-800', 701, 800), ('801-850', 801, 851)
) as bands(credit_band, lowest, highest) on credit_score between lowest and highest
where total_claims > 0
group by all
