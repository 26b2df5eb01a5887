-- uses: vessel_features
SELECT region, vessel_id,
       list_where(['effort_inside_mpa', 'gap_near_mpa', 'dark_then_reappear', 'encounter_inside_mpa',
                   'loitering_inside_mpa'], fired) AS flags,
       list_where([
           events_inside || ' event(s) recorded inside a Marine Protected Area.',
           gap_event_count || ' AIS disabling (gap) event(s) recorded near a Marine Protected Area.',
           'Went dark near a Marine Protected Area and reappeared nearby ' || dark_then_reappear_count || ' time(s).',
           encounter_count_inside
               || ' encounter event(s) (potential transshipment) recorded inside a Marine Protected Area.',
           loitering_count_inside || ' loitering event(s) recorded inside a Marine Protected Area.'], fired) AS reasons
FROM (
    SELECT *, [events_inside > 0, gap_event_count > 0, dark_then_reappear_count > 0, encounter_count_inside > 0,
               loitering_count_inside > 0] AS fired
    FROM vessel_features
)
