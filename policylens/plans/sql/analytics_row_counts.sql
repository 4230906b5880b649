-- query: build_analytics_layer
-- uses: kpi_underwriting, kpi_claims, loss_ratio, fraud_summary, geographic_summary
-- uses: underwriter_performance, adjuster_performance
select 'kpi_underwriting' as view_name, count(*) as row_count from kpi_underwriting
union all select 'kpi_claims', count(*) from kpi_claims
union all select 'loss_ratio', count(*) from loss_ratio
union all select 'fraud_summary', count(*) from fraud_summary
union all select 'geographic_summary', count(*) from geographic_summary
union all select 'underwriter_performance', count(*) from underwriter_performance
union all select 'adjuster_performance', count(*) from adjuster_performance
