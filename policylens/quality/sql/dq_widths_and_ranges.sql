-- uses: live_values
with widths(table_name, column_name, highest) as (
    values
        ('customers', 'first_name', 100), ('customers', 'last_name', 100),
        ('customers', 'ssn_hash', 64), ('customers', 'email', 255), ('customers', 'phone', 20),
        ('customers', 'address_line1', 255), ('customers', 'city', 100), ('customers', 'state', 2),
        ('customers', 'zip_code', 10), ('customers', 'occupation', 100),
        ('underwriters', 'first_name', 100), ('underwriters', 'last_name', 100),
        ('underwriters', 'employee_id', 20),
        ('adjusters', 'first_name', 100), ('adjusters', 'last_name', 100),
        ('adjusters', 'employee_id', 20), ('adjusters', 'region', 50),
        ('policies', 'policy_number', 20), ('claims', 'claim_number', 20),
        ('claim_payments', 'payee_name', 255),
        ('risk_factors', 'factor_type', 50), ('risk_factors', 'factor_value', 255),
        ('risk_factors', 'source', 50)
),
rules as (
    select table_name, column_name, 'width' as rule, 0 as lowest, highest from widths
    union all values
        ('customers', 'credit_score', 'range', 300, 850),
        ('policies', 'risk_score', 'range', 1, 100)
)
select
    table_name, column_name, rule,
    count(content) as values_checked,
    count(*) filter (
        if(rule = 'width', length(content), try_cast(content as double))
            not between lowest and highest
    ) as violations
from rules left join live_values using (table_name, column_name)
group by all
