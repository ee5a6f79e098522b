-- The scored events with the trigger of their investigation.
-- uses: scored_timeline, investigation_triggers
FROM scored_timeline JOIN investigation_triggers USING (investigation_id, hostname)
