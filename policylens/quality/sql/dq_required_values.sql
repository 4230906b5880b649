-- uses: live_values
with required(table_name, column_names) as (
    values
        ('customers', ['first_name', 'last_name', 'date_of_birth', 'gender', 'ssn_hash']),
        ('underwriters', ['first_name', 'last_name', 'employee_id', 'specialization']),
        ('adjusters', ['first_name', 'last_name', 'employee_id', 'specialization']),
        ('policies', [
            'policy_number', 'customer_id', 'product_type', 'coverage_amount', 'premium_amount',
            'deductible', 'effective_date', 'expiration_date', 'status', 'underwriting_status'
        ]),
        ('underwriting_decisions', [
            'policy_id', 'underwriter_id', 'decision', 'risk_category', 'decision_date'
        ]),
        ('claims', [
            'claim_number', 'policy_id', 'customer_id', 'incident_date', 'reported_date',
            'claim_type', 'status', 'priority'
        ]),
        ('claim_payments', [
            'claim_id', 'payment_date', 'amount', 'payment_type', 'payment_method'
        ]),
        ('risk_factors', ['policy_id', 'factor_type', 'factor_value', 'impact_score'])
),
filled as (select table_name, column_name, count(*) as n from live_values group by all)
select
    checked.table_name, checked.column_name,
    coalesce(ids.n, 0) as rows_checked,
    rows_checked - coalesce(filled.n, 0) as violations
from (select table_name, unnest(column_names) as column_name from required) as checked
left join filled using (table_name, column_name)
left join filled as ids on ids.table_name = checked.table_name and ids.column_name = 'row_key'
