"""Job registry, grouped by subject. Each job takes a session, an input directory and options, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crm_lake.models import deals as deal_models
from crm_lake.models import run_volumes
from crm_lake.models import tickets as ticket_models
from crm_lake.plans.activity import engagements, products, tickets
from crm_lake.plans.deals import quantiles, report, sales, timeline, views
from crm_lake.plans.extract import cursors, definitions, live, retries
from crm_lake.plans.history import changes, counts, maintenance
from crm_lake.plans.ingest import backfill, interrupts, loads, recovery, rewind, sync
from crm_lake.plans.matching import companies, contacts
from crm_lake.plans.pages import audits as page_audits
from crm_lake.plans.pages import records, scans
from crm_lake.plans.quality import links, properties
from crm_lake.plans.runs import admission, control, removals, reports
from crm_lake.plans.runs import audits as run_audits
from crm_lake.sources import landing, page_files
from crm_lake.streaming import commits as commit_streams
from crm_lake.streaming import ingest as page_stream
from crm_lake.streaming import links as link_stream
from crm_lake.streaming import records as record_streams

JOBS_BY_SUBJECT: dict[str, list[Callable[..., DataFrame]]] = {
    "Syncing": [
        admission.start_runs,
        control.control_runs,
        sync.sync_runs,
        live.fetch_live_provider,
        cursors.fetch_page_chains,
        definitions.fetch_property_definitions,
        retries.provider_call_retries,
    ],
    "Captured pages": [
        page_files.validate_page_files,
        records.normalize_records,
        records.rejected_records,
        records.record_source_times,
        records.merge_associations,
        page_audits.cursor_audit,
        page_audits.incremental_dry_run,
        page_audits.missed_updates,
        page_audits.missing_from_source,
    ],
    "Typed scans": [
        scans.scan_contacts,
        scans.scan_companies,
        scans.scan_deals,
        scans.scan_deals_options,
        scans.scan_tickets,
        scans.scan_line_items,
        scans.scan_engagements,
        scans.scan_stage_definitions,
        scans.scan_owners,
    ],
    "Loading and recovery": [
        loads.ingest_full_load,
        loads.ingest_incremental,
        loads.ingest_checkpoints,
        loads.commit_watermarks,
        loads.sync_to_deal_report,
        loads.replace_batches,
        backfill.ingest_runs_in_order,
        interrupts.interrupt_runs,
        recovery.recover_interrupted_runs,
        recovery.resume_stopped_runs,
        rewind.rewind_watermarks,
        landing.land_batches,
        landing.load_landed_files,
    ],
    "Deals": [
        report.current_records,
        report.deal_report,
        report.tenant_deals,
        views.publish_lake_views,
        views.publish_lasting_views,
        report.deal_report_as_of,
        report.deal_report_changes,
        sales.deal_stage_totals,
        sales.company_deal_totals,
        sales.weighted_forecast,
        timeline.deal_stage_transitions,
        timeline.month_end_deal_totals,
        quantiles.approx_amount_quantiles,
    ],
    "Engagements, tickets and products": [
        engagements.owner_activity,
        engagements.idle_deals,
        engagements.engagements_by_stage,
        tickets.ticket_backlog,
        products.product_revenue,
    ],
    "History": [
        changes.record_versions,
        changes.property_changes,
        changes.out_of_order_versions,
        changes.run_change_summary,
        counts.row_reconciliation,
        counts.approx_record_counts,
        maintenance.merge_current_records,
        maintenance.compact_history,
        maintenance.expire_history,
        maintenance.purge_tenant,
        maintenance.start_lake,
        maintenance.compact_lake,
    ],
    "Data quality and matching": [
        properties.property_catalog,
        properties.schema_drift,
        properties.deal_property_audit,
        properties.frequent_property_values,
        links.broken_references,
        contacts.contact_company_matches,
        contacts.contact_clusters,
        companies.company_groups,
        companies.similar_companies,
    ],
    "Runs": [
        reports.run_status,
        reports.run_results,
        reports.list_runs,
        reports.tenant_statistics,
        removals.remove_runs,
        run_audits.resume_points,
        run_audits.commit_reconciliation,
        run_audits.watermark_audit,
        run_audits.sync_freshness,
        run_audits.run_spacing,
    ],
    "Models": [
        deal_models.deal_win_scores,
        deal_models.deal_amount_estimates,
        ticket_models.ticket_priority_predictions,
        run_volumes.run_volume_anomalies,
    ],
    "Streams": [
        page_stream.stream_ingest,
        link_stream.stream_deal_links,
        record_streams.stream_current_records,
        record_streams.stream_deal_report,
        record_streams.stream_stage_totals,
        commit_streams.stream_run_progress,
        commit_streams.stream_load_rate,
        commit_streams.stream_load_sessions,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
