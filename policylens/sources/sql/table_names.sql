select table_name, table_name not in ('underwriters', 'adjusters') as is_changing
from unnest([
    'customers', 'underwriters', 'adjusters', 'policies',
    'underwriting_decisions', 'claims', 'claim_payments', 'risk_factors'
]) as listed(table_name)
