SELECT s.* FROM {routed_slips} AS s JOIN form_rounds USING (round_id) WHERE layout <> 'window'
