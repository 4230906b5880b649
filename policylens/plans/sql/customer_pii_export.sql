-- uses: live_customers
select
    customer_id, sha256(email) as email_hash, sha256(phone) as phone_hash,
    year(date_of_birth)::int as birth_year, gender, state, credit_score, occupation, annual_income
from live_customers
