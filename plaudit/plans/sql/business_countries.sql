SELECT business_id, state, country FROM businesses LEFT JOIN country_states USING (state)
