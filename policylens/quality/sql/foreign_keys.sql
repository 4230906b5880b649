select *
from (
    values
        ('policies', 'customer_id', 'customers'),
        ('underwriting_decisions', 'policy_id', 'policies'),
        ('underwriting_decisions', 'underwriter_id', 'underwriters'),
        ('claims', 'policy_id', 'policies'),
        ('claims', 'customer_id', 'customers'),
        ('claims', 'adjuster_id', 'adjusters'),
        ('claim_payments', 'claim_id', 'claims'),
        ('risk_factors', 'policy_id', 'policies')
) as declared(table_name, column_name, parent_table)
