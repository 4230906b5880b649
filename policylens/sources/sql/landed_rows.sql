-- The rows of all eight tables, with every column that any of them has.
select 'customers' as table_name, customer_id as row_key, * from customers
union all by name
select 'underwriters' as table_name, underwriter_id as row_key, * from underwriters
union all by name select 'adjusters' as table_name, adjuster_id as row_key, * from adjusters
union all by name select 'policies' as table_name, policy_id as row_key, * from policies
union all by name
select 'underwriting_decisions' as table_name, decision_id as row_key, * from underwriting_decisions
union all by name select 'claims' as table_name, claim_id as row_key, * from claims
union all by name
select 'claim_payments' as table_name, payment_id as row_key, * from claim_payments
union all by name select 'risk_factors' as table_name, factor_id as row_key, * from risk_factors
