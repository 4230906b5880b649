-- uses: live_values
select
    table_name, column_name,
    count(content) as values_checked,
    count(content) filter (content not in codes) as violations,
    count(distinct content) filter (content not in codes) as distinct_bad_values
from (
    values
        ('customers', 'gender', ['M', 'F', 'O']),
        ('underwriters', 'specialization',
            ['AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL', 'GENERAL']),
        ('adjusters', 'specialization', ['AUTO', 'PROPERTY', 'LIABILITY', 'MEDICAL']),
        ('policies', 'product_type', ['AUTO', 'HOME', 'LIFE', 'HEALTH', 'COMMERCIAL']),
        ('policies', 'status', ['ACTIVE', 'EXPIRED', 'CANCELLED', 'SUSPENDED']),
        ('policies', 'underwriting_status', ['PENDING', 'APPROVED', 'DECLINED', 'REFERRED']),
        ('underwriting_decisions', 'decision',
            ['APPROVED', 'DECLINED', 'REFERRED', 'COUNTER_OFFER']),
        ('underwriting_decisions', 'risk_category', ['LOW', 'MEDIUM', 'HIGH', 'VERY_HIGH']),
        ('claims', 'claim_type',
            ['COLLISION', 'THEFT', 'FIRE', 'WATER', 'LIABILITY', 'MEDICAL', 'PROPERTY']),
        ('claims', 'status', ['OPEN', 'UNDER_REVIEW', 'APPROVED', 'DENIED', 'SETTLED', 'CLOSED']),
        ('claims', 'priority', ['LOW', 'MEDIUM', 'HIGH', 'URGENT']),
        ('claim_payments', 'payment_type', ['PARTIAL', 'FINAL', 'SUPPLEMENT']),
        ('claim_payments', 'payment_method', ['CHECK', 'ACH', 'WIRE'])
) as coded(table_name, column_name, codes)
left join live_values using (table_name, column_name)
group by all
